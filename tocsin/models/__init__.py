"""Models not available in MLlib. At each step, tasks compute partial sums and only those sums are aggregated.

========================  ==========================================================================
``boosting``              Regularised boosted trees, training multiple models in shared data passes
``trees``                 Single trees: fitting from aggregated statistics and routing rows to leaves
``linear``                Squared-hinge and logistic classifiers, trained in shared data passes
``blocks``                Compressed row blocks used to train the boosted and linear models
``components``            PCA of sparse vectors, up to a target explained variance ratio
``neighbours``            Approximate nearest neighbours of sparse vectors
``tsne``                  A two-dimensional t-SNE embedding that preserves those neighbourhoods
========================  ==========================================================================
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
