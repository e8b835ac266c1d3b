SELECT *, string_split(category_code, '.')[1] AS category_level_1, string_split(category_code, '.')[2] AS category_level_2, string_split(category_code, '.')[3] AS category_level_3, string_split(category_code, '.')[4] AS category_level_4 FROM silver
