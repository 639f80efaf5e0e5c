"""Operators that turn a web crawl into training data for language models.

Each takes and returns DataFrames. Documents require the columns `doc_id` and `text`, and pages require `page_id`,
`url` and `html`. Other columns are ignored regardless of name, and the `drop_...` functions pass them through.
"""
