-- The grading scales: result types, their marks from lowest to highest, and the marks' scores.
WITH scales(result_types, marks, scores) AS (
    VALUES
        (['$attribute'], ['unsatisfactory', 'inconsistent', 'meets', 'excels', 'exceeds'], [0, 33.3, 66.6, 100, 100]),
        (['$ibd', '$mypcalc', '$mypgrade'], ['1', '2', '3', '4', '5', '6', '7'],
            [0, 16.6, 33.3, 49.9, 66.5, 83.1, 100]),
        (['$mypcriteria'], ['0', '1', '2', '3', '4', '5', '6', '7', '8'], [0, 12.5, 25, 37.5, 50, 62.5, 75, 87.5, 100]),
        (['$sacegrade'], ['e-', 'e', 'e+', 'd-', 'd', 'd+', 'c-', 'c', 'c+', 'b-', 'b', 'b+', 'a-', 'a', 'a+'],
            [0, 7.1, 14.3, 21.4, 28.6, 35.7, 42.9, 50, 57.1, 64.3, 71.4, 78.6, 85.7, 92.9, 100]),
        (['0-7'], ['0', '1', '2', '3', '4', '5', '6', '7'], [0, 14.3, 28.6, 42.9, 57.1, 71.4, 85.7, 100]),
        (['ohccdnye'], ['nye', 'd', 'c', 'hc', 'o'], [0, 25, 50, 75, 100])
)
SELECT scale, unnest(marks) AS mark, CAST(unnest(scores) AS DECIMAL(16, 2)) AS score
FROM (SELECT unnest(result_types) AS scale, marks, scores FROM scales)
