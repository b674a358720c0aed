"""Operators that prepare text for training language models.

================== ===========================================================================
``warc``           Indexed web archives, read using coalesced byte ranges
``html_text``      Main content extraction using a minimum cut over a page's text blocks
``quality``        Repetition rules and a line-level conditional random field
``jaccard``        Near-duplicate detection using an exact similarity join on word shingles
``credentials``    Detection of secrets and their associated identifiers and endpoints
``mixing``         Source resampling to target weights using hash thresholds
``token_counts``   Byte-pair encoding token counts without producing token IDs
``sentence_piece`` SentencePiece encoding and decoding using the tokenizers library
``sharding``       Balanced sharding using sampled split points
``neighbours``     Approximate nearest neighbour search using a k-means tree
================== ===========================================================================

Throughout this package, words are delimited by ASCII whitespace and null text is treated as empty.
Columns added by an operator overwrite input columns of the same name; all other columns pass
through. The rest of the library does not depend on this package.
"""
