"""marquee: Spark jobs that turn crawled entertainment records into clean, partitioned tables.

The crawl holds one JSON object per line about songs, artists, albums, music videos, films,
series, variety shows, episodes, concerts, box office, social accounts and popularity indexes.
Every job here is a DataFrame -> DataFrame function, so Catalyst plans the work and the same
code runs on a laptop or a large cluster.
"""

__version__ = "0.1.0"
