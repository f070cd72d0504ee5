"""Jobs: the monthly crawl tables, database back-fills, reports, audits and publishing steps."""
