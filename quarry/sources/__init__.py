"""Collections (tables and views), bulk loads and exports."""
