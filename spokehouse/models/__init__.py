"""Silver and Gold model definitions, as pure transformations with no I/O."""
