"""DataFrame operators for subscription, product-usage and payment analytics."""
