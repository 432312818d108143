"""Convert web pages and raw documents into training data for language models.

Operators take and return DataFrames. They expect the columns `doc_id` and `text` for documents, and `page_id`,
`url` and `html` for pages. Other columns may have any name. Nothing else in the library depends on this package.
"""
