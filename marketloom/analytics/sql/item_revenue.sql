-- uses: sales
SELECT week, category, line_value::DOUBLE AS revenue FROM sales
