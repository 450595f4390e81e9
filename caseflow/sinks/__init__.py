"""Writers.  Each takes its target location as an argument."""
