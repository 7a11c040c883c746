"""Generic relational steps, parameterised by column names and reused by
every table job."""
