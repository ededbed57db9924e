SELECT * FROM swept_elements
