"""Text-corpus preparation: deduplication, filtering, scanning and tokenization of document tables.

Every operator takes a DataFrame and returns a DataFrame; the queries at the
end of each module apply it to a folder of Parquet tables.
"""
