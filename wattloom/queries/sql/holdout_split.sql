-- needs: matrix_days
SELECT guid, dt,
       row_number() OVER (ORDER BY md5('1|' || guid || '|' || dt), guid, dt) <= (count(*) OVER () + 4) // 5 AS is_test
FROM matrix_days
