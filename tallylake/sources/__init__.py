"""Reading and writing: input schemas, topics, Parquet tables, CSV files and message sinks."""
