"""DataFrame steps of the dwell job: extents, the rule, state, offsets, rollups."""
