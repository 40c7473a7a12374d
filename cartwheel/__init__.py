"""cartwheel: a Spark-native warehouse and report suite for web-shop clickstream events.

Raw nested analytics events are flattened, cleaned, and loaded into a star schema
(date, user, device, category, price-versioned product and page dimensions; sales
and event-item facts). Reports, data-quality checks, incremental merges and
streaming maintenance jobs run on top of that warehouse as DataFrame plans.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
