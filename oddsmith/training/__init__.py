"""Train logistic regression models.

Every fit minimises the mean log loss plus an L1 term: ``penalty`` times the sum of the absolute
weights, each scaled by its feature's sample standard deviation. The intercept is not regularised,
and weights are on the original feature scale.
"""
