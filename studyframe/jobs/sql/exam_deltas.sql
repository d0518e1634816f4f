WITH
-- include: _exams
done AS (SELECT 1)
SELECT * FROM exam_pairs
