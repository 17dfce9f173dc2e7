"""Preparing text corpora for model training.

Each module holds one operator on DataFrames and its query over a folder of
tables:

* ``sharding`` - a keyed permutation of all rows, dealt out to equal shards.
* ``contamination`` - benchmark passages found through word templates.
* ``repeated_lines`` - lines that many documents share, with reversible counts.
* ``near_duplicates`` - documents linked by shingle similarity.
* ``mixing`` - source weights by temperature, realised as whole passes.
* ``personal_data`` - e-mail, network, card, phone, account and address spans.
* ``url_rules`` - host and path rules, plus rules mined from labelled URLs.
* ``chat_format`` - conversations as template text with a loss mask.
* ``vector_search`` - exact highest inner products.
* ``quality`` - votes of labelled neighbours in a latent space.
* ``fingerprints`` - mergeable sketches that estimate how much text documents share.
* ``filter_audit`` - what quality filters remove alone and in every order.
* ``manifest`` - a Merkle tree over all rows, with a proof for each.

``words``, ``graph`` and ``frames`` hold what several of them share.
"""
