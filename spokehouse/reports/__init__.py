"""Revenue, demand, fleet and rider reports built on the star schema."""
