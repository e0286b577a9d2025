"""Reports on sales, products, payments and customers. All reports count duplicate rows once.

Each report is a transformation of staged DataFrames, so it can also run on warehouse views or the
current orders. A corresponding job in the same module applies it to a source directory.
"""
