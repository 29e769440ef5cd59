SELECT * FROM managers JOIN manager_ranks USING (id)
