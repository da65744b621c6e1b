"""Reading raw tables with declared schemas, stored period tables, CSV in and out."""
