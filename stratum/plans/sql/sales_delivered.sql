SELECT * FROM ({sales_global}) g WHERE shipping_status = 'Delivered'
