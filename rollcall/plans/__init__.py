"""Jobs that compose operators over the input tables, materialise and publish results."""
