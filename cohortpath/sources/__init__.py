"""Reading and writing: raw tables with declared schemas, stored month tables, CSV and JDBC."""
