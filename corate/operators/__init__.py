"""DataFrame -> DataFrame operators.

Ratings frames use the columns ``user_id``, ``business_id`` and ``stars``; the
clean ratings frame holds one row per (user_id, business_id).
"""
