"""Sources and sinks: crawl lines, delimited text, database copies and partitioned tables."""
