"""Sources and sinks: landed feed files, schedules, the release export, tables."""
