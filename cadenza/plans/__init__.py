"""Jobs: each reads the catalogue tables under a folder and runs one report,
export, lookup or load end to end, returning its result as a DataFrame."""
