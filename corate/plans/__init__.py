"""Ready-made jobs: each takes a session and a folder of rating tables and returns a DataFrame.

Every job reads whole tables; nothing is sampled, capped or filtered by id.
"""
