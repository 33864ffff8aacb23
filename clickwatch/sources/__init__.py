"""Sources and sinks: tables, ad log files, topics and result stores."""
