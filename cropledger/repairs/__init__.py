"""Tools for correcting the source sheets: work lists, key corrections and entity resolution."""
