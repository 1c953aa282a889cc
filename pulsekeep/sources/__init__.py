"""Sources and sinks: landing directories, tables, storage zones and relational databases."""
