"""Plans: the dimension and fact builds, checks, loads and analyst queries."""
