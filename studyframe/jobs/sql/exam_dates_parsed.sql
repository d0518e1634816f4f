WITH
-- include: _exams
done AS (SELECT 1)
SELECT date_raw, any_value(exam_date) AS exam_date, count(*) AS rows FROM exam_dated WHERE date_raw IS NOT NULL
GROUP BY date_raw
