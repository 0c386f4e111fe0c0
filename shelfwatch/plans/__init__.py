"""The catalog load plan and the named jobs over a table folder."""
