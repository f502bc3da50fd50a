"""Landing raw export files and loading typed lookups."""
