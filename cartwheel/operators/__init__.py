"""DataFrame-in / DataFrame-out operators of the warehouse and its reports."""
