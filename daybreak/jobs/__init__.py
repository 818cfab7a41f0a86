"""Jobs that write tables. Each job modifies only its own named subdirectories of the output directory."""
