"""Models trained on cleaned trips.

Each model aggregates its training data into counts or moments in a single pass and fits on those,
so training on years of trips takes one scan rather than one per iteration.
"""
