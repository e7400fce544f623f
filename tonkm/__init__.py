"""tonkm — a Spark engine for road-freight price indices in pesos per tonne-kilometre.

Monthly registry extracts become a corridor index: eligible rows, the busiest
corridors, their monthly cost per tonne-kilometre, the market-wide move, each
corridor's own move and a robust score of it, and a ranked monthly bulletin.
"""

__version__ = "0.1.0"
