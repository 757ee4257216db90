"""Sources and sinks: landed tables, the message topic, HTTP polling, the readings table."""
