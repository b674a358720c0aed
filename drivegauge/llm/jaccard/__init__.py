"""Exact partition-based Jaccard similarity join on word shingles.

Based on Deng, Li, Wen and Feng, "An Efficient Partition Based Method for Exact Set Similarity
Joins", VLDB 2015. Two similar sets differ in at most ``d`` shingles, where ``d`` depends on their
sizes. Shingles are hash-partitioned into segments, and each set has a budget of ``d + 1`` probe
units: one unit looks up exact matches of a segment, and a second looks up all segments that differ
from it by one shingle. By the pigeonhole principle, these probes find every similar set. Units are
allocated to the shortest posting lists.

``segments`` computes the signatures, ``short_lists`` runs the low-cost probes, ``crowded_lists``
does cost-based allocation for the sets that need more, ``components`` computes connected
components, and ``join`` combines these steps and verifies every candidate pair on its actual words.
"""

from drivegauge.llm.jaccard.join import JaccardJoin, drop_near_duplicates
from drivegauge.llm.jaccard.segments import Similarity

__all__ = ["JaccardJoin", "Similarity", "drop_near_duplicates"]
