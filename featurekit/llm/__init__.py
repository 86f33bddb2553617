"""Training-data operators: WARC archives, deduplication, decontamination,
toxicity scoring, tokenising, chat formatting, nearest neighbours, sharding.

Nothing else in the library imports this subpackage.
"""
