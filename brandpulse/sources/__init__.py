"""Sources and sinks: landed items, staged tables, the registry and calendar,
and the warehouse folder that layers appends and state versions over them."""
