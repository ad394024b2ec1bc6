"""Jobs: batch jobs over a folder of tables (``batch``) and the scheduled refresh of result tables (``refresh``)."""
