"""Exact cosine similarity search over sparse vectors with heavily skewed features.

Vectors are called *items* and their dimensions *features*. Songs are compared by their listeners
(item = song, feature = user), and users by their songs (item = user, feature = song).

Two items have a nonzero dot product only if they share a feature, so the naive approach is a
self-join on feature. That is quadratic for a *high-frequency feature*, one shared by very many
items, such as a guest account that played half the catalog or a song that half of all users heard.
The modules handle this as follows:

* ``vectors`` self-joins only on features of bounded frequency, and looks up the contribution of
  high-frequency features for the requested pairs only.
* ``search`` generates the candidate pairs. It prunes a pair only when an upper bound proves that
  it can't be in the result.
* ``blocks`` compares items that share several high-frequency features and can't be pruned. Compute
  can be quadratic in the number of such items, but only qualifying pairs are emitted as rows.
* ``shortlist`` is a cheaper, approximate alternative to the exact search.
* ``signatures`` lets an approximate threshold join drop dissimilar pairs as they are generated.
"""
