"""Sources and sinks: table scans, stream scans, append and overwrite sinks."""
