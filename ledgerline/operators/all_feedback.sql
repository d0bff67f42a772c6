-- The feedback table as stored.
SELECT * FROM feedback
