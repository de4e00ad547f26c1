"""DataFrame-to-DataFrame transformations.

Most take ``keys``, a list of grouping columns. Without keys they return one global result; with
keys they compute it per group (restaurant, menu item or saved selection) in a single job.
"""
