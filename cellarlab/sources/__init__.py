"""Sources and sinks: table reads, lab-export parsing, table replacement."""
