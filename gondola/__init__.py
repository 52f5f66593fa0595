"""gondola: price-basket analytics on Spark DataFrames.

The library turns stored product pages and a raw price-reading feed into a
status-coded daily price history, and computes like-for-like basket change
between any two dates, month-to-date and week-over-week movement, the biggest
risers and fallers, unavailable products and ready-to-publish report rows.
Every operator is a function from DataFrames to a DataFrame; nothing runs on
the Spark driver beyond planning.
"""

__version__ = "0.1.0"
