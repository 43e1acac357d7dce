"""Tables maintained incrementally with Structured Streaming.

Each table exposes `follow`, which returns an unstarted writer so the caller can choose the trigger
and checkpoint location, and `read`, which returns the table's current contents.

Searches can arrive weeks late and must still be included, so no job uses a watermark. Jobs keep
their state in their own tables or in Spark's state store, and each micro-batch writes only the
rows it changes.
"""
