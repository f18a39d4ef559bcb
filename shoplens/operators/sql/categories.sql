SELECT DISTINCT category_name FROM products WHERE category_name IS NOT NULL AND category_name <> ''
