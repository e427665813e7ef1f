"""Connected components, as the near-copy operators use them."""

from stripeforge.operators.components import connected_components

__all__ = ["connected_components"]
