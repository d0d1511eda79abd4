"""Named batch jobs. Each takes ``(spark, root)``, where ``root`` is the folder
holding the tables, and returns a DataFrame; jobs that write a table return
the table as read back from its new location."""
