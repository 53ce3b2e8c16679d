"""Sources and sinks: raw trip files, CSV lines, the warehouse table."""
