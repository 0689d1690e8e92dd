"""A PySpark marketing lakehouse that processes raw feeds through bronze, silver and gold layers and builds reports."""
