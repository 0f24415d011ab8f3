"""DataFrame operators of the close.  Each takes and returns DataFrames and is planned by Catalyst."""
