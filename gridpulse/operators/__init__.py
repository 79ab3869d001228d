"""DataFrame -> DataFrame operators of the zone and pollution workload."""
