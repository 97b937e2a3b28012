"""Reports on facility history, upcoming expiries and entity resolution."""
