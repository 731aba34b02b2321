"""Tools for previewing how individual build steps affect real data, without running them."""
