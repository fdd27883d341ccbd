"""Text corpus preprocessing for language model training.

========================  ==========================================================================
``archives``              Read and write web pages as ZIP packages of WARC records
``classifiers``           Classify documents by quality, toxicity and language
``line_templates``        Remove boilerplate lines whose template recurs across documents
``licenses``              Detect file licences from in-file notices or the nearest licence file
``decontamination``       Detect benchmark contamination in documents
``near_duplicates``       Cluster near-duplicate texts and embeddings
``packing``               Tokenise documents and pack them into training sequences
``spelling``              Group words with their less frequent spelling variants
``infilling``             Convert documents to and from fill-in-the-middle examples
``personal_data``         Detect and mask PII (addresses and numbers), including obfuscated forms
========================  ==========================================================================

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
